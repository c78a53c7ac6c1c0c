"""Jobs that clean, de-duplicate, score and pack documents, web pages and vectors for training."""

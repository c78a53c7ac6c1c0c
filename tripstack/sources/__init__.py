"""Reading trip files, the source catalog and the staging table."""

"""Reading the order and supply tables: declared schemas, typed loading and job output folders."""

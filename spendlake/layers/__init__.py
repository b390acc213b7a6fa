"""Data lake storage layers and the pipeline that connects them."""

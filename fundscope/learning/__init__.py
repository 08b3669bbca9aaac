"""Text mining of records beyond keyword matching. Models are trained with MLlib."""

"""Data sources: cached listing pages, keyword lists, text uploads and message topics."""

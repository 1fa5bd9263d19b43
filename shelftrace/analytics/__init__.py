"""Reports on histories and product documents, implemented as DataFrame transformations."""

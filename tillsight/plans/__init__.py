"""The four end-to-end jobs. Each reads an input, writes CSV tables to a directory and returns them."""

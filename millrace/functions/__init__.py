"""See the package docstring of millrace."""

"""Analysis of the links and redirects that visitors followed between pages."""

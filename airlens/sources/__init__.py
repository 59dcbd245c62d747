"""Readers for the landed tables, pages, exports, census files and geometry."""

"""Readers for the landing area, the stored layers and external databases."""

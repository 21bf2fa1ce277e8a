"""Readers for landing files and delivered tables, all using explicit schemas."""

"""Readers for the tables and files the guard works on."""

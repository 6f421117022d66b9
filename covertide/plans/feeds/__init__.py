"""Scanning, profiling and loading of CSV feed files with schema drift."""

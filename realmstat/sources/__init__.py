"""Readers and writers for game exports, raw logs, captures and terrain files."""

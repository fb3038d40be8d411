"""Lazy DataFrame operators; each takes DataFrames (plus plain parameters) and returns one."""

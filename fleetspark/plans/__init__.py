"""Jobs that compose operators and write their outputs."""

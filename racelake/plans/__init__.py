"""Jobs over a folder of input tables, one function per report or table."""

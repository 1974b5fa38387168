"""Write side: typed targets, atomic publishing and load plans."""

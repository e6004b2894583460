"""The analyses, one module per area.  Each function takes DataFrames and
parameters and returns a lazy DataFrame; nothing here triggers an action."""

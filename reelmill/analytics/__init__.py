"""Data marts and reports, implemented as transformations of validated DataFrames."""

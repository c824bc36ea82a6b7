"""Column -> Column functions: odds arithmetic, bands, time parsing and links."""

"""Column functions on simulator texts, grades and units."""

"""Jobs over a delivery folder: each takes (spark, folder of tables) and returns
a DataFrame built from the operators."""

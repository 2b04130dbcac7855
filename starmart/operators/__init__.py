"""DataFrame -> DataFrame operators: cleaning, joins and lookups, dimension and
fact builders, quality reports, ordering."""

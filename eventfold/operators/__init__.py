"""DataFrame-to-DataFrame operators: typed event tables, joins, time features, labels and checks."""

"""DataFrame -> DataFrame operators: latest version per key, sales totals,
running totals and dashboard breakdowns."""

"""Jobs: versioned lake tables, the medallion refresh, table upkeep and the registered queries."""

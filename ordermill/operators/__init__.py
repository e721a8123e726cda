"""DataFrame -> DataFrame operators: feed preparation, audit, cleaning, warehouse, marts, KPIs."""

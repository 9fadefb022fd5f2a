"""Domain reports: retail, shop, staff and league, plus table profiling."""

"""Business reports: the six standard reports, hierarchical rollups and period comparisons."""

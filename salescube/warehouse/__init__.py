"""Jobs that load, validate, publish and export the warehouse."""

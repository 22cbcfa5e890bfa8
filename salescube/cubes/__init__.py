"""Full, partial, compressed and approximate sales cubes, and tools for choosing among them."""

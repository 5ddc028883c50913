"""Column-expression building blocks: time parsing, GeoJSON, planar geometry, hex cells, JSON lists."""

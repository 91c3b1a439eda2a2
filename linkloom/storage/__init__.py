"""Storage with atomic folder writes: outputs, job stages, scratch tables and keyed tables."""

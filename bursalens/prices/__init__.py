"""Price bars: rollups, the rollup store, downloads, quality checks and time-series analyses."""

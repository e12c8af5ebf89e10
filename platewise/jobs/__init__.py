"""Job entry points that read input paths and write output paths. Run them with ``python -m platewise``."""

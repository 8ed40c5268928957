"""DataFrame -> DataFrame steps of the crop-market pipeline."""

"""Whole jobs: the feature build, the programs around it and the catalog of
ready-made reports over a folder of tables."""

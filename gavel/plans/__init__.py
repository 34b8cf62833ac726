"""Jobs and report functions over folders of tables."""

"""Jobs that combine sources, operators and the store to build, update, repair and serve history."""

"""Jobs that map stress and test for spatial clustering."""

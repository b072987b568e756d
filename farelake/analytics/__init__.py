"""Reports over clean trips: revenue, volume, traffic, the trip network and sketches."""

"""End-to-end jobs: each reads its input, quarantines invalid lines and writes to one output folder."""

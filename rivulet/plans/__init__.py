"""Jobs and runs: operators wired to sources and sinks, over a folder of named tables."""

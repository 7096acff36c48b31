"""DataFrame-to-DataFrame operators; they never read files, collect rows or read the clock."""

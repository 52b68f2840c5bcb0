"""Named jobs: each reads the stored tables of a folder and returns the
result DataFrame, lazily; nothing is collected."""

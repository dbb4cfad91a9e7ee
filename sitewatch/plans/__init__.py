"""Named jobs: each builds its result from the input tables under a folder."""

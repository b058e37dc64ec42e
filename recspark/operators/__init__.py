"""DataFrame-to-DataFrame operators over typed ratings, catalogue and text."""

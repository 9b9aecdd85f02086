"""DataFrame-to-DataFrame operators; each is lazy and composes with DataFrame.transform."""

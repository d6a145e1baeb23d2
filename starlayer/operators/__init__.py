"""DataFrame-to-DataFrame operators: cleansing, layer builds, the star schema,
and the analytical and data-quality queries over it."""

"""Plans of the nightly load: normalisation, validation, star schema, features and reports."""

"""DataFrame -> DataFrame transformations over trips and indicator rows."""

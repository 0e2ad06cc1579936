"""Entity resolution: map free-text values to countries, regions and organisations."""

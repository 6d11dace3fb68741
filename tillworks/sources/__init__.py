"""Raw input readers. All use an explicit schema rather than schema inference."""

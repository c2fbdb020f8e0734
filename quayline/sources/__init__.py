"""Raw feed readers, the landing CSV parser and the batch loaders and sinks."""

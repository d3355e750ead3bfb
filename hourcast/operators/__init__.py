"""The data work of the engine, as DataFrame-to-DataFrame operators."""

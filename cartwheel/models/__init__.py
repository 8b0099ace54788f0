"""Models trained on staged events. Predictive models are fit on data strictly before a cutoff."""

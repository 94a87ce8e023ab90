"""Models trained on the star schema. Predictive models use only data from before their cutoff date."""

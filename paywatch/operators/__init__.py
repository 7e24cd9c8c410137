"""DataFrame-to-DataFrame operators of the payment funnels."""

"""DataFrame operators of the purchase, trade, beer-sale and order jobs."""

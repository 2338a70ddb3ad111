"""Repair plans for the seven-table store, built from the operators. Plans compute the results and jobs write them."""

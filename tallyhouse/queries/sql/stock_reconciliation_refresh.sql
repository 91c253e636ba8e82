SELECT * EXCLUDE (state) FROM reconciliation_states WHERE state = 'new'

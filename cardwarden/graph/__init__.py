"""Link analysis: clients with shared identifiers, risk propagation through terminals, and fraud ring detection."""

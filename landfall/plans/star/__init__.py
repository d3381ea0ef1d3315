"""The star schema: three dimensions and a fact table linking each arrival to its port and city."""

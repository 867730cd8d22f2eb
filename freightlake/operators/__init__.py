"""DataFrame -> DataFrame building blocks of the shipment-event lake."""

SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
       attributes.BusinessAcceptsCreditCards AS attributes_BusinessAcceptsCreditCards,
       attributes.RestaurantsReservations AS attributes_RestaurantsReservations,
       attributes.GoodForKids AS attributes_GoodForKids,
       attributes.RestaurantsPriceRange2 AS attributes_RestaurantsPriceRange2,
       attributes.Ambience AS attributes_Ambience, attributes.Alcohol AS attributes_Alcohol,
       attributes.NoiseLevel AS attributes_NoiseLevel, attributes.WiFi AS attributes_WiFi, categories,
       hours.Monday AS hours_Monday, hours.Tuesday AS hours_Tuesday, hours.Wednesday AS hours_Wednesday,
       hours.Thursday AS hours_Thursday, hours.Friday AS hours_Friday, hours.Saturday AS hours_Saturday,
       hours.Sunday AS hours_Sunday
FROM venues

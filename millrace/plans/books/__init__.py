"""Book shop orders: cleaning, sales reports and segmentation."""

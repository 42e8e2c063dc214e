"""The portable model (preprocessing, trees and link function) and its PMML 4.4 representation."""
